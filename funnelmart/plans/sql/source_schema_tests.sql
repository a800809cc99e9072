-- The failures of each data test, next to the size of its table.
WITH tests(table_name, test, column_name, failing_rows) AS (VALUES
    ('marketing_perf_raw', 'not_null', 'date',
     (SELECT count(*) - count(date) FROM marketing_perf_raw)),
    ('marketing_perf_raw', 'not_null', 'campaign_id',
     (SELECT count(*) - count(campaign_id) FROM marketing_perf_raw)),
    ('marketing_perf_raw', 'unique', 'date,campaign_id',
     (SELECT count(*) - count(DISTINCT (date, campaign_id)) FROM marketing_perf_raw
      WHERE date IS NOT NULL AND campaign_id IS NOT NULL)),
    ('marketing_perf_raw', 'accepted_values', 'channel',
     (SELECT count(*) FROM marketing_perf_raw
      WHERE channel NOT IN ('LinkedIn Ads', 'Google Ads', 'Organic Search', 'Email', 'Events'))),
    ('conversion_raw', 'not_null', 'conversion_id',
     (SELECT count(*) - count(conversion_id) FROM conversion_raw)),
    ('conversion_raw', 'not_null', 'conversion_date',
     (SELECT count(*) - count(conversion_date) FROM conversion_raw)),
    ('conversion_raw', 'unique', 'conversion_id',
     (SELECT count(conversion_id) - count(DISTINCT conversion_id) FROM conversion_raw)),
    ('conversion_raw', 'accepted_values', 'conversion_type',
     (SELECT count(*) FROM conversion_raw
      WHERE conversion_type NOT IN ('MQL', 'Demo Request', 'Trial Sign-up', 'Closed Won'))),
    ('conversion_raw', 'relationship', 'campaign_id',
     (SELECT count(campaign_id) FROM conversion_raw
      ANTI JOIN marketing_perf_raw USING (campaign_id))),
    ('conversion_raw', 'consistent', 'revenue',
     (SELECT count(*) FROM {{valued_conversions}} WHERE is_win = (revenue IS NULL))),
    ('crm_events_raw', 'not_null', 'user_id',
     (SELECT count(*) - count(user_id) FROM crm_events_raw)),
    ('crm_events_raw', 'not_null', 'status_change_date',
     (SELECT count(*) - count(status_change_date) FROM crm_events_raw)),
    ('crm_events_raw', 'accepted_values', 'customer_status',
     (SELECT count(*) FROM crm_events_raw
      WHERE customer_status NOT IN ('Active', 'At Risk', 'Expanded', 'Churned', 'Active Free Tier',
                                    'Upgraded to Premium'))),
    ('crm_events_raw', 'consistent', 'monthly_recurring_revenue',
     (SELECT count(*) FROM crm_events_raw
      WHERE ifnull(customer_status IN ('Churned', 'Active Free Tier'), false)
            <> (monthly_recurring_revenue IS NULL))),
    ('campaign_budgets_dim', 'relationship', 'campaign_id',
     (SELECT count(campaign_id) FROM campaign_budgets_dim
      ANTI JOIN marketing_perf_raw USING (campaign_id)))
), sizes(table_name, total_rows) AS (VALUES
    ('marketing_perf_raw', (SELECT count(*) FROM marketing_perf_raw)),
    ('conversion_raw', (SELECT count(*) FROM conversion_raw)),
    ('crm_events_raw', (SELECT count(*) FROM crm_events_raw)),
    ('campaign_budgets_dim', (SELECT count(*) FROM campaign_budgets_dim))
)
SELECT *, failing_rows = 0 AS passed FROM tests JOIN sizes USING (table_name)
