SELECT * FROM {{silver_statistics}}
