"""Reading feeds (Parquet tables, text lines, folders of new files, topics) and
writing results (tables, labelled outputs, SQL views, topics)."""
