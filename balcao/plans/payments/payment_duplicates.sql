SELECT arquivo, linha, first_linha FROM pagamentos WHERE duplicate
