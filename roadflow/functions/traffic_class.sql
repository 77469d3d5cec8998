CASE WHEN speed BETWEEN 0 AND 9 THEN 'heavy' WHEN speed BETWEEN 10 AND 20 THEN 'medium' ELSE 'free' END
