to_timestamp(floor(epoch(publish_time) / 60) * 60)
