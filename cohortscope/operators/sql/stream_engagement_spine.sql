-- uses: engagement_spine
SELECT * FROM engagement_spine
