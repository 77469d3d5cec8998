coalesce(segment_length > 0 AND NOT regexp_matches(segment_length::VARCHAR, 'nan|inf'), false)
