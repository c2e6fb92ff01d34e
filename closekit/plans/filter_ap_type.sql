-- AP documents of type D in key form.
SELECT * FROM ap_documents WHERE lower(rtrim(doc_type)) = 'd'
