"""ETL pipelines that load the star schema into the data lake and the warehouse."""
