-- like: listing_staging with paged_listings for landed_listings
