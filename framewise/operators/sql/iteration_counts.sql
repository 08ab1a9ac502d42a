SELECT query_name, test_id, max(iteration) AS n_iterations FROM profile_samples GROUP BY ALL
