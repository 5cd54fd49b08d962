"""Apache Spark ETL that loads order documents into a star schema and builds reports from it."""
