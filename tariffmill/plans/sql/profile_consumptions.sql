SELECT
    unnest(['id', 'anio', 'destino', 'estrato', 'consumo']) AS column_name,
    count(*) AS row_count,
    count(*) - unnest([count(id), count(anio), count(destino), count(estrato), count(consumo)]) AS null_count,
    unnest([
        count(DISTINCT id), count(DISTINCT anio), count(DISTINCT destino), count(DISTINCT estrato),
        count(DISTINCT consumo)
    ]) AS distinct_count,
    unnest([NULL, min(anio), NULL, min(estrato), min(consumo)]) AS min_value,
    unnest([NULL, max(anio), NULL, max(estrato), max(consumo)]) AS max_value,
    unnest([min(length(id)), NULL, min(length(destino)), NULL, NULL])::INTEGER AS min_length,
    unnest([max(length(id)), NULL, max(length(destino)), NULL, NULL])::INTEGER AS max_length
FROM consumptions
