(segment_id <> 0 AND speed <> -2 AND NOT $is_stale)
