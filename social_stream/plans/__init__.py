"""End-to-end jobs. Each job takes ``(spark, root)``, reads the tables under ``root`` and returns
its result as a DataFrame; writers for the result tables sit beside the jobs."""
