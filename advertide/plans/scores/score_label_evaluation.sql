WITH scores AS (SELECT round(confidence::DOUBLE * 1000)::INT AS score, is_job_ad FROM labelled)
SELECT
    threshold,
    count(*) FILTER (score >= threshold AND is_job_ad) AS true_pos,
    count(*) FILTER (score >= threshold AND NOT is_job_ad) AS false_pos,
    count(*) FILTER (score < threshold AND is_job_ad) AS false_neg,
    count(*) FILTER (score < threshold AND NOT is_job_ad) AS true_neg,
    true_pos / (true_pos + false_pos) AS "precision",
    true_pos / nullif(true_pos + false_neg, 0) AS recall
FROM scores, (SELECT DISTINCT score AS threshold FROM scores)
GROUP BY threshold
