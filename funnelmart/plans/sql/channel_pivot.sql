-- The mix table without its adstock.
SELECT * EXCLUDE (adstock_spend_linkedin, adstock_spend_google) FROM {{mmm_features}}
