-- Every campaign with the number of its contacts and of their responses.
SELECT c.*,
       (SELECT count(*) FROM campaign_contacts WHERE campaign_id = c.campaign_id) AS contacts,
       (SELECT count(*) FROM campaign_contacts WHERE campaign_id = c.campaign_id AND responded)
           AS responses
FROM campaigns c
