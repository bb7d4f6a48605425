CASE WHEN isfinite(norm_scale / nullif(events_count, 0) * 100) THEN norm_scale / events_count * 100 END
