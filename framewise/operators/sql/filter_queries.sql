SELECT * FROM profile_samples WHERE query_name IN ('q1', 'q2', 'q4', 'q5', 'q6', 'q7', 'q8')
