WITH RECURSIVE tagged AS (
    SELECT DISTINCT receipt_id, unnest([
        CASE WHEN category <> '' THEN 'category=' || category END,
        CASE WHEN buyer_sex IN ('1', '2') THEN 'sex=' || buyer_sex END,
        CASE WHEN buyer_age IN ('1', '2', '3', '4') THEN 'age=' || buyer_age END]) AS tag
    FROM receipt_rows
    WHERE receipt_id <> ''
), held(tags, receipt_id, receipts) AS (
    SELECT DISTINCT []::VARCHAR[], receipt_id, count(DISTINCT receipt_id) OVER () FROM tagged
    UNION ALL
    SELECT list_append(tags, tag), receipt_id, receipts
    FROM held JOIN tagged USING (receipt_id)
    WHERE tag > coalesce(tags[-1], '')
    QUALIFY count(*) OVER (PARTITION BY tags, tag) >= greatest(3, receipts / 500)
), frequent AS (
    SELECT tags, count(*) AS n, count(*) / receipts AS support FROM held GROUP BY tags, receipts
)
SELECT cause.tags AS antecedent, tag[10:] AS dessert, joint.n AS joint_receipts,
    joint.n / cause.n AS confidence, joint.n / cause.n / effect.support AS lift
FROM (SELECT *, unnest(tags) AS tag FROM frequent WHERE len(tags) > 1) AS joint
JOIN frequent AS cause ON cause.tags = list_filter(joint.tags, lambda other: other <> tag)
JOIN frequent AS effect ON effect.tags = [tag]
WHERE tag IN (SELECT 'category=' || category FROM report_slices) AND 10 * joint.n >= cause.n
