SELECT
    post_id,
    count(*) FILTER (label.is_job_ad) AS advert_labels,
    count(*) FILTER (NOT label.is_job_ad) AS other_labels,
    labelled.is_job_ad AS verdict,
    2 * count(*) FILTER (label.is_job_ad = labelled.is_job_ad) < count(label.is_job_ad) AS outvoted,
    confidence,
    text
FROM labelled JOIN post_labels AS label USING (post_id)
GROUP BY post_id, labelled.is_job_ad, confidence, text
HAVING advert_labels > 0 AND other_labels > 0
