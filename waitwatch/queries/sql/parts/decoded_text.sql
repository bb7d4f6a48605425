-- The column `text` with numeric entities and the common named ones decoded once.
coalesce(array_to_string(list_transform(regexp_extract_all(text, '(?s)&#?\w+;|[^&]+|&'), lambda piece: CASE
    WHEN regexp_full_match(piece, '&#[0-9]+;') THEN chr(piece[3:-2]::INT)
    WHEN regexp_full_match(piece, '&#[xX][0-9a-fA-F]+;') THEN chr(('0x' || piece[4:-2])::INT)
    ELSE coalesce(
        MAP {'&amp;': '&', '&lt;': '<', '&gt;': '>', '&quot;': '"', '&apos;': '''', '&nbsp;': chr(160)}[piece], piece)
END), ''), text)
