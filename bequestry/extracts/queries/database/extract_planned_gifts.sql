-- Accounts with a planned gift that is still being cultivated. The list holds the closed stages.
-- Many databases ignore trailing spaces when they compare, so ids are compared with a dot after them.
SELECT account_id
FROM (
    SELECT DISTINCT account_id, account_id || '.' AS exact_id
    FROM opportunities
    WHERE LOWER(RTRIM(gift_type)) = 'planned gift'
      AND amount > 0
      AND LOWER(RTRIM(stage_name)) NOT IN (
          'withdrawn', 'closed lost', 'closed won', 'pledge completed',
          'contractual posted', 'refunded', 'voided', 'to be deleted')
) AS givers
