-- Accounts with a planned gift that is still being cultivated. The list holds the closed stages.
SELECT DISTINCT account_id
FROM opportunities
WHERE gift_type COLLATE UTF8_LCASE_RTRIM = 'planned gift'
  AND amount > 0
  AND stage_name COLLATE UTF8_LCASE_RTRIM NOT IN (
      'withdrawn', 'closed lost', 'closed won', 'pledge completed',
      'contractual posted', 'refunded', 'voided', 'to be deleted')
