SELECT * EXCLUDE (address, phones), address.region AS address_region, address.city AS address_city
FROM person_snapshots
