['_comments', '_direction', '_fromst', '_last_updt', '_length', '_lif_lat', '_lit_lat', '_lit_lon',
 '_strheading', '_tost', '_traffic', 'segmentid', 'start_lon', 'street']
