"""Jobs: each function takes (spark, root) where root is a lake folder of stored tables,
and returns the DataFrame the job produces. Jobs that write (bronze, silver, staging,
star) keep their tables in a fresh folder under the session's shared checkpoint root."""
