"""End-to-end jobs over a folder of tables: each reads the tables, runs operators and, where the
job's purpose is a stored result, writes it to the shared folder and returns the stored rows."""
