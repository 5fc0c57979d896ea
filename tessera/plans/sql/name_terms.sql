SELECT DISTINCT id, unnest(regexp_extract_all(lower(info.name), '\p{L}+')) AS term FROM file_docs
