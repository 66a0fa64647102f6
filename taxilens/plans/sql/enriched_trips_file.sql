SELECT * FROM enriched_file
