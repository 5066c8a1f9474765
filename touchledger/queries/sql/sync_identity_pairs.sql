-- Each browser and account that were seen together.
SELECT DISTINCT client_id, account_id FROM account_sightings
