WITH pl AS (SELECT * FROM places WHERE lower(regexp_replace(city, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'hồ chí minh')
SELECT chain, pos, title, city, imageUrl, totalScore, reviewsCount, phone, url FROM pl
