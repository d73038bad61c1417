-- needs: listing_staging
SELECT * FROM listing_staging
