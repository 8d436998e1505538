"""Jobs over the project's tables. Each job takes a session and the folder
holding the tables (``<dir>/<name>.parquet``) and returns a DataFrame; jobs
that write files put them under the session's shared folder."""
