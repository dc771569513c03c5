-- Monthly targets, every row as loaded.
SELECT ano, mes, estado, meta_faturamento_mensal FROM state_targets
