"""Where jobs read from: topic and table folders in batch or as streams,
broker topics, JDBC tables, binary files and generated rows."""
