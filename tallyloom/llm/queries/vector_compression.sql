WITH RECURSIVE vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector, len(embedding) // 16 AS width
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), parts AS (
    SELECT vec_id, label, part, vector[part * width + 1:part * width + width] AS own FROM vectors, range(16) AS numbers(part)
), books(n_rounds, part, entry, centre) AS (
    SELECT 0, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, own FROM parts QUALIFY entry < 64
    UNION ALL
    SELECT n_rounds + 1, part, entry, if(members IS NULL, centre, [
        floor(list_sum([member[place] FOR member IN members]) / len(members))::BIGINT FOR place IN range(1, len(centre) + 1)
    ])
    FROM (
        SELECT n_rounds, part, entry, centre, list(own) FILTER (is_nearest) AS members
        FROM (
            SELECT books.*, own, row_number() OVER (
                PARTITION BY vec_id, part
                ORDER BY list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(own, centre)]), entry
            ) = 1 AS is_nearest
            FROM books JOIN parts USING (part)
            WHERE n_rounds < 2
        )
        GROUP BY n_rounds, part, entry, centre
    )
), assigned AS (
    SELECT vec_id, label, part, entry,
        list_sum([(pair[1] - pair[2]) * (pair[1] - pair[2]) FOR pair IN list_zip(own, centre)]) AS distance
    FROM books JOIN parts USING (part)
    WHERE n_rounds = 2
    QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
    (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
    (
        SELECT sha256(string_agg(array_to_string(centre, ','), ',' ORDER BY part, entry)) FROM books WHERE n_rounds = 2
    ) AS codebooks_sha256
FROM assigned
GROUP BY vec_id, label
