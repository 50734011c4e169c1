-- needs: daily_by_region
FROM daily_by_region
