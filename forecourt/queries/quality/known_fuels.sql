SELECT unnest(['U91', 'P95', 'P98', 'E10', 'E85', 'DL', 'PDL', 'B20', 'LPG', 'EV']) AS fueltype
