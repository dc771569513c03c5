SELECT round(CAST(CAST(sum(CAST(meta_faturamento_mensal AS DECIMAL(28, 10))) AS VARCHAR) AS DECIMAL(38, 12)), 2)::DOUBLE AS meta_total
FROM metas
