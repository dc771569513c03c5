WITH por_ano AS (
    SELECT categoria_produto, produto, ano, sum(quantidade) AS u, CAST(sum(CAST(receita AS DECIMAL(28, 10))) AS DOUBLE) AS r
    FROM vendas
    WHERE flag_outlier_qtd = 0 AND receita IS NOT NULL AND ano IN (2024, 2025)
    GROUP BY ALL
),
efeitos AS (
    SELECT
        coalesce(a.categoria_produto, b.categoria_produto) AS categoria_produto,
        coalesce(a.r, 0) AS r0,
        coalesce(b.r, 0) AS r1,
        coalesce(a.u, 0) <> 0 AND coalesce(b.u, 0) <> 0 AS nos_dois,
        (b.u - a.u) * (a.r / a.u) AS volume,
        (b.r / b.u - a.r / a.u) * b.u AS preco
    FROM (FROM por_ano WHERE ano = 2024) a
    FULL JOIN (FROM por_ano WHERE ano = 2025) b
        ON a.categoria_produto IS NOT DISTINCT FROM b.categoria_produto AND a.produto IS NOT DISTINCT FROM b.produto
)
SELECT
    categoria_produto,
    round(CAST(sum(r0) AS DECIMAL(28, 8)), 2)::DOUBLE AS receita_2024,
    round(CAST(sum(r1) AS DECIMAL(28, 8)), 2)::DOUBLE AS receita_2025,
    round(CAST(coalesce(sum(volume) FILTER (nos_dois), 0) AS DECIMAL(28, 8)), 2)::DOUBLE AS efeito_volume,
    round(CAST(coalesce(sum(preco) FILTER (nos_dois), 0) AS DECIMAL(28, 8)), 2)::DOUBLE AS efeito_preco,
    round(CAST(coalesce(sum(r1 - r0) FILTER (NOT nos_dois), 0) AS DECIMAL(28, 8)), 2)::DOUBLE AS efeito_sortimento
FROM efeitos
GROUP BY categoria_produto
