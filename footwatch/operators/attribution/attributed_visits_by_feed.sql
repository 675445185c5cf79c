SELECT * FROM feed_sums
