-- One document per user id: the one from the largest page offset, then the last position.
SELECT doc.id AS id, arg_max(doc, struct_pack(o := page_offset, p := position)) AS doc
FROM documentos
GROUP BY doc.id
