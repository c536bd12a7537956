-- The unigram columns of document_likelihoods. The empty string stands for the token that closes a text.
WITH tokens AS (
    SELECT
        doc_id,
        held_out,
        unnest(list_append(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT
    doc_id,
    held_out,
    count(*) AS n_tokens,
    count(n) AS n_known,
    train_tokens,
    sum(log10((coalesce(n, 0) + 0.5) / (train_tokens + 0.5 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
