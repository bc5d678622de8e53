"""Writers: text files, broker topics and JDBC upserts."""
