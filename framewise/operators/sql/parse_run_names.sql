WITH {{ runs }}
SELECT * FROM directories
