-- The CRM's won deals and marketing's won conversions, side by side.
WITH sales AS (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY opportunity_id) AS entry
    FROM crm_opportunities_raw WHERE stage = 'Closed Won'
), marketing AS (
    FROM conversion_raw WHERE conversion_type = 'Closed Won' AND conversion_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC, revenue DESC) = 1
)
SELECT opportunity_id, conversion_id,
       CASE WHEN opportunity_id IS NULL THEN 'marketing_only'
            WHEN conversion_id IS NULL THEN 'unlinked'
            WHEN entry > 1 THEN 'duplicate'
            WHEN conversion_type IS NULL THEN 'sales_only'
            ELSE 'matched'
       END AS status,
       deal_size, revenue,
       if(status = 'matched', revenue::DECIMAL(18, 2) - deal_size::DECIMAL(18, 2), NULL)::DOUBLE
           AS difference
FROM sales FULL JOIN marketing USING (conversion_id)
