SELECT gender, college, identity, count(*) AS class_size, class_size >= 5 AS k_ok,
    count(DISTINCT top_doc_type)::INT AS distinct_values, distinct_values >= 2 AS distinct_l_ok,
    2 ^ entropy(top_doc_type) AS entropy_l, round(entropy_l, 9) >= 2 AS entropy_l_ok
FROM patron_reading GROUP BY gender, college, identity
