-- Each distinct opportunity that meets a rule, with the rule and its points.
SELECT DISTINCT opportunity_id, account_id, created_at, rule_name, points
FROM opportunities
JOIN (VALUES ('planned gift', 'planned_gift', 25),
             ('stock gift', 'stock_gift', 7),
             ('donor advised fund', 'daf_gift', 10)) AS rules(kind, rule_name, points)
  ON kind = lower(rtrim(gift_type, ' '))
WHERE rule_name <> 'planned_gift'
   OR amount > 0 AND lower(rtrim(stage_name, ' ')) NOT IN (
       'withdrawn', 'closed lost', 'closed won', 'pledge completed',
       'contractual posted', 'refunded', 'voided', 'to be deleted')
