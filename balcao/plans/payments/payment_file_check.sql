SELECT arquivo, run_date, n_lines, missing_columns, verdict FROM arquivos
