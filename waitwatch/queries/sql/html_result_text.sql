SELECT seq, option_id, rundate, result_text FROM $result_texts
