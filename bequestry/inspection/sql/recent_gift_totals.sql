SELECT account_id, list_sum([*COLUMNS('^gifts_year_')]) AS recent_gifts FROM ${yearly_gift_counts}
