-- uses: priced
WITH draft_texts AS (SELECT *, replace(replace(tarifa, '%', ''), ',', '.') AS number FROM tariff_proposals),
drafts AS (
    SELECT
        proposal, lower(trim(destino, ' ')) AS name,
        CASE WHEN regexp_full_match(estrato, ' *[+-]?\d+ *') THEN TRY_CAST(estrato AS INTEGER) END AS stratum,
        round(TRY_CAST(number AS FLOAT)::DOUBLE, 2)::FLOAT::DOUBLE AS rate
    FROM draft_texts
    WHERE regexp_full_match(number, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AND isfinite(TRY_CAST(number AS FLOAT))
),
today AS (
    SELECT file_no, line_no, sector_id, min(calculated_rate) AS charge
    FROM priced
    WHERE rate IS NOT NULL AND calculated_rate IS NOT NULL
    GROUP BY ALL
),
repriced AS (
    SELECT
        proposal, file_no, line_no, consumption * d.rate / 100 AS new_share,
        coalesce(round(TRY_CAST(new_share::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, new_share) AS new_raw,
        CASE
            WHEN floor_amount IS NULL THEN new_raw
            WHEN new_raw IS NULL THEN floor_amount
            ELSE greatest(least(new_raw, cap_amount), floor_amount)
        END AS owed
    FROM priced p JOIN drafts d ON name = lower(category) AND (category <> 'Residencial' OR d.stratum = p.stratum)
),
proposed AS (
    SELECT
        proposal, file_no, line_no,
        min(coalesce(round(TRY_CAST(owed::VARCHAR AS DECIMAL(38, 20)), 2)::VARCHAR::DOUBLE, owed)) AS offer
    FROM repriced
    GROUP BY ALL
),
questions AS (SELECT *, unnest(ARRAY(SELECT DISTINCT proposal FROM tariff_proposals)) AS proposal FROM today)
SELECT
    proposal, sector_id, count(*) AS records, count(*) - count(offer) AS unpriced,
    count(*) FILTER (offer > charge) AS raised, count(*) FILTER (offer < charge) AS lowered,
    count(*) FILTER (offer = charge) AS unchanged,
    coalesce(sum(charge) FILTER (offer IS NOT NULL), 0) AS current_sum, coalesce(sum(offer), 0) AS proposed_sum
FROM questions LEFT JOIN proposed USING (proposal, file_no, line_no)
GROUP BY proposal, sector_id
