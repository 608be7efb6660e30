-- Events loaded more than once, with copies, files and whether the amounts disagree.
SELECT psp_reference, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT coalesce(CAST(gross AS VARCHAR), '~') || '|' || coalesce(CAST(fee AS VARCHAR), '~')
                      || '|' || coalesce(CAST(net AS VARCHAR), '~')) > 1 AS amounts_differ
FROM gateway_settlements GROUP BY psp_reference HAVING count(*) > 1
