-- Cleaned sales lines, as the sales load writes them.
SELECT
    r.id_venda,
    CAST(r.data AS TIMESTAMP) AS data,
    CAST(year(CAST(r.data AS TIMESTAMP)) AS INTEGER) AS ano,
    CAST(month(CAST(r.data AS TIMESTAMP)) AS INTEGER) AS mes,
    r.canal,
    r.tipo_pagamento,
    r.estado,
    CASE r.cidade
        WHEN 'Belo Horisonte' THEN 'Belo Horizonte'
        WHEN 'BH' THEN 'Belo Horizonte'
        WHEN 'Brasilia' THEN 'Brasília'
        WHEN 'Rio de Janero' THEN 'Rio de Janeiro'
        WHEN 'Rio de Janeiro/RJ' THEN 'Rio de Janeiro'
        WHEN 'SP - São Paulo' THEN 'São Paulo'
        WHEN 'Sao Paolo' THEN 'São Paulo'
        WHEN 'Sâo Paulo' THEN 'São Paulo'
        ELSE r.cidade
    END AS cidade,
    r.produto,
    r.quantidade,
    COALESCE(r.valor_unitario, p.preco_medio) AS valor_unitario,
    r.custo_unitario,
    r.categoria_produto,
    r.id_parceiro,
    r.id_cliente,
    r.genero_cliente,
    r.data_nascimento_cliente,
    r.feedback_cliente,
    r.status_entrega,
    r.cupom_utilizado,
    r.flag_primeira_compra,
    CASE WHEN r.quantidade >= 100 THEN 1 ELSE 0 END AS flag_outlier_qtd,
    r.quantidade * COALESCE(r.valor_unitario, p.preco_medio) AS receita,
    r.quantidade * r.custo_unitario AS custo,
    r.quantidade * COALESCE(r.valor_unitario, p.preco_medio) - r.quantidade * r.custo_unitario AS margem
FROM sale_records r
LEFT JOIN (
    SELECT produto, avg(valor_unitario) AS preco_medio
    FROM sale_records
    WHERE produto IS NOT NULL
    GROUP BY produto
) p ON r.produto = p.produto
