SELECT opportunity_id, stage_name
FROM opportunities
WHERE lower(rtrim(stage_name, ' ')) NOT IN (
    'withdrawn', 'closed lost', 'closed won', 'pledge completed',
    'contractual posted', 'refunded', 'voided', 'to be deleted')
