coalesce(concat(start_latitude, start_longitude, end_latitude, end_longitude) NOT LIKE '%nan%'
         AND abs(start_latitude) <= 90 AND abs(end_latitude) <= 90
         AND abs(start_longitude) <= 180 AND abs(end_longitude) <= 180, false)
