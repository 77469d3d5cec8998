make_timestamp(epoch_us(publish_time))::DATE
