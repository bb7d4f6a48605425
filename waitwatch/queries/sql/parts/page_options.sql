-- Every option's text; the placeholder has position 0.
SELECT seq, dropdown, entry_position, trim(regexp_replace($decoded_text, '[ \t\n\f\r]+', ' ', 'g'), ' ') AS label
FROM (SELECT seq, dropdown, (generate_subscripts(options, 1) - 1)::INT AS entry_position,
             regexp_replace(unnest(options), '</?[A-Za-z][^>]*>', '', 'g') AS text
      FROM $dropdowns)
