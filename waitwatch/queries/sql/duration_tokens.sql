SELECT seq, string_split(result_text, ' ') AS tokens FROM $result_texts
