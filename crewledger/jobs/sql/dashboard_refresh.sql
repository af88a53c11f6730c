-- uses: capacity_board, capacity_alerts, capacity_rollup, regional_supply_and_demand
-- uses: leader_client_drilldown, weighted_opportunities, leave_calendar_daily
SELECT 'capacity_board' AS table_name, count(*) AS row_count FROM capacity_board
UNION ALL SELECT 'capacity_alerts', count(*) FROM capacity_alerts
UNION ALL SELECT 'capacity_rollup', count(*) FROM capacity_rollup
UNION ALL SELECT 'regional_supply_and_demand', count(*) FROM regional_supply_and_demand
UNION ALL SELECT 'leader_client_drilldown', count(*) FROM leader_client_drilldown
UNION ALL SELECT 'weighted_opportunities', count(*) FROM weighted_opportunities
UNION ALL SELECT 'leave_calendar_daily', count(*) FROM leave_calendar_daily
