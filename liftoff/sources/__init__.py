"""Sources of launch documents: landed tables and files, polls, URLs and JDBC."""
