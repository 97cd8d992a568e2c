"""The shop's batch jobs: each takes (spark, data_dir) and returns a DataFrame
over the feed tables in data_dir, raw or landed."""
