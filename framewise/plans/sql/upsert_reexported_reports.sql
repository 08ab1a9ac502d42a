WITH {{ exports }}
SELECT * FROM merged
