SELECT * FROM metas
