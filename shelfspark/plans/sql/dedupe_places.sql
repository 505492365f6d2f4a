WITH pl AS (SELECT *, CASE WHEN chain = 'BHX' THEN regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '(siêu thị|bách hóa xanh|bách hoá xanh|xanh|bhx)', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') WHEN chain = 'WM' THEN regexp_replace(regexp_replace(regexp_replace(regexp_replace(lower(coalesce(title, '')), '(siêu thị|cửa hàng|ch|winmart\+?|vinmart\+?|win\+?|wm\+?|wm|win)', '', 'g'), '[^a-zA-Z0-9\s\p{Z}\x{85}]', '', 'g'), '[\s\p{Z}\x{85}]+', ' ', 'g'), '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g') END AS norm_title FROM places WHERE lower(regexp_replace(city, '^[\s\p{Z}\x{85}]+|[\s\p{Z}\x{85}]+$', '', 'g')) = 'hồ chí minh')
SELECT chain, norm_title, min(pos) AS first_pos, max(pos) AS last_pos,
  arg_max_null(title, pos) AS title, arg_max_null(imageUrl, pos) AS imageUrl, arg_max_null(totalScore, pos) AS totalScore,
  arg_max_null(reviewsCount, pos) AS reviewsCount, arg_max_null(phone, pos) AS phone, arg_max_null(url, pos) AS url
FROM pl GROUP BY chain, norm_title
