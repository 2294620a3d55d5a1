-- A quarter of the documents, drawn by how much their word n-grams resemble the benchmark's.
WITH texts AS (
    SELECT doc_id, false AS is_target, text FROM documents
    UNION ALL
    SELECT NULL, true, text FROM benchmark
), worded AS (
    SELECT doc_id, is_target, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), features AS (
    SELECT doc_id, is_target,
        unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS feature
    FROM worded
), crc_table AS (
    SELECT [list_reduce(range(8), lambda c, _: xor(c >> 1, (c & 1) * 3988292384), n)
        FOR n IN range(256)] AS steps
), buckets AS (
    SELECT feature, xor(4294967295, list_reduce(
        [('0x' || pair)::BIGINT FOR pair IN regexp_extract_all(hex(feature), '..')],
        lambda c, byte: xor(steps[(xor(c, byte) & 255) + 1], c >> 8), 4294967295)) % 10000 AS bucket
    FROM (SELECT DISTINCT feature FROM features), crc_table
), gains AS (
    SELECT bucket, floor(1000 * ln(
        (count_if(is_target) + 1)::DOUBLE * (sum(count_if(NOT is_target)) OVER () + 10000)
        / ((count_if(NOT is_target) + 1)::DOUBLE * (sum(count_if(is_target)) OVER () + 10000))
    ))::BIGINT AS gain
    FROM features JOIN buckets USING (feature)
    GROUP BY bucket
), weights AS (
    SELECT doc_id, count(*) AS size, floor(sum(gain) / count(*))::BIGINT AS mean_gain
    FROM features JOIN buckets USING (feature) JOIN gains USING (bucket)
    WHERE NOT is_target
    GROUP BY doc_id
), scored AS (
    SELECT doc_id, coalesce(size, 0) AS n_features, coalesce(mean_gain, 0) AS weight,
        (('0x' || left(sha256('7:' || doc_id), 8))::BIGINT + 0.5::DOUBLE) / 4294967296 AS uniform,
        weight + floor(-1000 * ln(-ln(uniform)))::BIGINT AS score, len(words) >= 20 AS is_eligible
    FROM worded LEFT JOIN weights USING (doc_id)
    WHERE NOT is_target
)
SELECT doc_id, n_features, weight, score,
    CASE WHEN row_number() OVER best <= 25 * count_if(is_eligible) OVER () // 100
        THEN row_number() OVER best END AS rank
FROM scored
WINDOW best AS (ORDER BY is_eligible DESC, score DESC, doc_id)
