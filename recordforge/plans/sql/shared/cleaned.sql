-- Shared views: the two feeds ingested with the baseline sentinel rule, baseline cleaning,
-- address and name standardization, and the complete match rows.
WITH ingested AS (
  SELECT 1 AS FILE_NAME, row_no AS ROW_NO, CASE WHEN name1 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE name1 END AS ENTITY, CASE WHEN address1 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE address1 END AS ADDRESS, CASE WHEN city1 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE city1 END AS CITY, CASE WHEN zip1 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE zip1 END AS ZIPCODE FROM feed_one
  UNION ALL
  SELECT 2 AS FILE_NAME, row_no AS ROW_NO, CASE WHEN name2 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE name2 END AS ENTITY, CASE WHEN address2 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE address2 END AS ADDRESS, CASE WHEN city2 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE city2 END AS CITY, CASE WHEN zip2 IN ('NAN', 'nan', '', ' ') THEN NULL ELSE zip2 END AS ZIPCODE FROM feed_two
),
normalized AS (
  SELECT FILE_NAME, ROW_NO, trim(upper(replace(regexp_replace(ENTITY, '[ \t\n\x0B\f\r]+', ' ', 'g'), 'ß', 'ss'))) AS ENTITY, trim(upper(replace(regexp_replace(ADDRESS, '[ \t\n\x0B\f\r]+', ' ', 'g'), 'ß', 'ss'))) AS ADDRESS, trim(upper(replace(regexp_replace(CITY, '[ \t\n\x0B\f\r]+', ' ', 'g'), 'ß', 'ss'))) AS CITY, trim(upper(replace(regexp_replace(ZIPCODE, '[ \t\n\x0B\f\r]+', ' ', 'g'), 'ß', 'ss'))) AS ZIPCODE FROM ingested
),
stripped AS (
  SELECT FILE_NAME, ROW_NO, trim(regexp_replace(ENTITY, '[^a-zA-Z0-9 ]', '', 'g')) AS ENTITY, trim(regexp_replace(ADDRESS, '[^a-zA-Z0-9 ]', '', 'g')) AS ADDRESS, trim(regexp_replace(CITY, '[^a-zA-Z0-9 ]', '', 'g')) AS CITY, trim(regexp_replace(ZIPCODE, '[^a-zA-Z0-9 ]', '', 'g')) AS ZIPCODE FROM normalized
),
basic AS (
  SELECT FILE_NAME, ROW_NO, ENTITY, ADDRESS, CITY, lpad(ZIPCODE, 5, '0') AS ZIPCODE FROM stripped
),
suffixed AS MATERIALIZED (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace((CASE WHEN length(ENTITY) > 4 AND ends_with(ENTITY, 'INC') THEN regexp_replace(ENTITY, 'INC$', '') ELSE ENTITY END), '\s+LLC\s*$', '', 'g'), '\s+CORPORATION\s*$', '', 'g'), '\s+INCORPORATED\s*$', '', 'g'), '\s+COMPANY LTD\s*$', '', 'g'), '\s+CO LTD\s*$', '', 'g'), '\s+LTD\s*$', '', 'g'), '\s+INC\s*$', '', 'g'), '\s+LLC\s*$', '', 'g'), '\s+CORPORATION\s*$', '', 'g'), '\s+CORP\s*$', '', 'g'), '\s+INCORPORATED\s*$', '', 'g'), '\s+COMPANY LTD\s*$', '', 'g'), '\s+CO LTD\s*$', '', 'g'), '\s+LTD\s*$', '', 'g'), '\s+INC\s*$', '', 'g'), '\s+LLC\s*$', '', 'g') AS STRIPPED_ENTITY,
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(ADDRESS, '\bRD\b', 'ROAD', 'g'), '\bSTE\b', 'SUITE', 'g'), '\bSUITE\s*(\d+)\b', 'SUITE \1', 'g'), '\bDR\b', 'DRIVE', 'g'), '\b(ST|STE|STR)\b', 'STREET', 'g'), '\b(AV|AVE|AVENU)\b', 'AVENUE', 'g'), '\bBLVD\b', 'BOULEVARD', 'g'), '\bBLVD(\d+)\b', 'BOULEVARD \1', 'g'), '\bBLVD(\S+)\b', 'BOULEVARD \1', 'g'), '(\S*?)BLVD', '\1 BOULEVARD', 'g'), '\b(HWY|HIGHWY|HGHWY|HWYUS|HWYY|HWYS|USHWY|HWYHWY|KHWY)\b', 'HIGHWAY', 'g'), '\bHWY(\d+)\b', 'HIGHWAY \1', 'g'), '\bNHWY\b', 'N HIGHWAY', 'g'), '\bSHWY\b', 'S HIGHWAY', 'g'), '\bWHWY\b', 'W HIGHWAY', 'g'), '\bEHWY\b', 'E HIGHWAY', 'g'), '\bTHWY\b', 'T HIGHWAY', 'g'), '\bMILITARYHWY\b', 'MILITARY HIGHWAY', 'g'), '\bFEDERALHWY\b', 'FEDERAL HIGHWAY', 'g'), '\bNCHWY\b', 'NC HIGHWAY', 'g'), '(\d+)\s*HWY\b', '\1 HIGHWAY', 'g'), '\bHWY(\d+[A-Za-z]?)\b', '\1 HIGHWAY', 'g'), '\bHWYUNIT\b', 'HIGHWAY UNIT', 'g'), '\bN\b', 'NORTH', 'g'), '\bS\b', 'SOUTH', 'g'), '\bE\b', 'EAST', 'g'), '\bW\b', 'WEST', 'g'), '\bNE\b', 'NORTH EAST', 'g'), '\bSE\b', 'SOUTH EAST', 'g'), '\bNW\b', 'NORTH WEST', 'g'), '\bSW\b', 'SOUTH WEST', 'g'), '\bCIR\b', 'CIRCLE', 'g'), '\bEST\b', 'ESTATE', 'g'), '\b(PKWY|PKY|PKWAY|PWY)\b', 'PARKWAY', 'g'), '\b(FWY|FRWY)\b', 'FREEWAY', 'g'), '\bLK\b', 'LAKE', 'g'), '\bLN\b', 'LANE', 'g'), '\bMT\b', 'MOUNT', 'g'), '\bPT\b', 'POINT', 'g'), '\bWY\b', 'WAY', 'g') AS CLEAN_ADDRESS
  FROM basic
),
branded AS (
  SELECT *, CASE
    WHEN (starts_with(STRIPPED_ENTITY, 'SUBWAY')) THEN 'SUBWAY'
    WHEN (starts_with(STRIPPED_ENTITY, 'WALMART')) OR (starts_with(STRIPPED_ENTITY, 'WAL MART')) THEN 'WALMART'
    WHEN (starts_with(STRIPPED_ENTITY, 'HOLIDAY INN EXPRESS')) THEN 'HOLIDAY INN EXPRESS'
    WHEN (starts_with(STRIPPED_ENTITY, 'HOLIDAY INN')) THEN 'HOLIDAY INN'
    ELSE STRIPPED_ENTITY END AS BRAND_ENTITY
  FROM suffixed
),
cleaned AS MATERIALIZED (
  SELECT *, CASE
    WHEN (contains(BRAND_ENTITY, 'DUNKIN DO')) OR (contains(BRAND_ENTITY, 'DUNKIN DU')) OR (starts_with(BRAND_ENTITY, 'DUNKIN')) THEN 'DUNKIN DONUTS'
    WHEN (contains(BRAND_ENTITY, 'PIZZA HUT')) THEN 'PIZZA HUT'
    WHEN (contains(BRAND_ENTITY, 'MCDONALDS')) THEN 'MCDONALDS'
    WHEN (contains(BRAND_ENTITY, 'DOMINOS')) THEN 'DOMINOS PIZZA'
    WHEN (contains(BRAND_ENTITY, 'BURGER KING')) THEN 'BURGER KING'
    WHEN (contains(BRAND_ENTITY, 'WENDYS') AND contains(BRAND_ENTITY, 'DBA')) THEN 'WENDYS'
    WHEN (contains(BRAND_ENTITY, 'KENTUCKY FRIED CHICKEN')) OR (contains(BRAND_ENTITY, 'KFC')) THEN 'KENTUCKY FRIED CHICKEN'
    WHEN (contains(BRAND_ENTITY, 'PAPA JOHNS PIZZA')) THEN 'PAPA JOHNS PIZZA'
    WHEN (contains(BRAND_ENTITY, 'DAIRY QUEEN')) THEN 'DAIRY QUEEN'
    WHEN (contains(BRAND_ENTITY, 'CHICK FIL A')) THEN 'CHICK FIL A'
    WHEN (contains(BRAND_ENTITY, 'ARBYS')) THEN 'ARBYS'
    WHEN (contains(BRAND_ENTITY, 'APPLEBEES NEIGHBORHOOD')) THEN 'APPLEBEES NEIGHBORHOOD GRILL AND BAR'
    WHEN (contains(BRAND_ENTITY, 'JIMMY JOHNS')) THEN 'JIMMY JOHNS'
    WHEN (contains(BRAND_ENTITY, 'US PROTECT')) OR (contains(BRAND_ENTITY, 'USPROTECT')) OR (starts_with(BRAND_ENTITY, 'U S PROTECT')) THEN 'US PROTECT'
    WHEN (contains(BRAND_ENTITY, 'UNITED STATES POSTAL SERVICE')) OR (contains(BRAND_ENTITY, 'US POSTAL SERVICE')) OR (starts_with(BRAND_ENTITY, 'USPS')) THEN 'UNITED STATES POSTAL SERVICE'
    WHEN (contains(BRAND_ENTITY, 'RIO FRESH')) THEN 'RIO FRESH PRODUCE'
    WHEN (contains(BRAND_ENTITY, 'FRONTERA PRODUCE')) THEN 'FRONTERA PRODUCEE'
    WHEN (contains(BRAND_ENTITY, 'SLM TRANS')) THEN 'SLM TRANS'
    WHEN (contains(BRAND_ENTITY, 'UNITED AIRLINES')) THEN 'UNITED AIRLINES'
    WHEN (contains(BRAND_ENTITY, 'GENERAL MOTORS')) THEN 'GENERAL MOTORS'
    WHEN (contains(BRAND_ENTITY, 'CVS')) THEN 'CVS PHARMACY'
    WHEN (contains(BRAND_ENTITY, 'WALGREENS')) THEN 'WALGREENS PHARMACY'
    WHEN (contains(BRAND_ENTITY, '7 ELEVEN')) THEN '7 ELEVEN'
    WHEN (contains(BRAND_ENTITY, 'QUALITY INN')) THEN 'QUALITY INN'
    WHEN (contains(BRAND_ENTITY, 'OUTBACK STEAKHOUSE')) THEN 'OUTBACK STEAKHOUSE'
    WHEN (contains(BRAND_ENTITY, 'SUPER 8 MOTEL')) THEN 'SUPER 8 MOTEL'
    WHEN (contains(BRAND_ENTITY, 'IHOP')) OR (contains(BRAND_ENTITY, 'INTERNATIONAL HOUSE OF PANCAKES')) THEN 'INTERNATIONAL HOUSE OF PANCAKES'
    WHEN (contains(BRAND_ENTITY, 'SONIC DRIVE IN')) THEN 'SONIC DRIVE IN'
    WHEN (contains(BRAND_ENTITY, 'DENNYS')) THEN 'DENNYS'
    WHEN (contains(BRAND_ENTITY, 'JERSEY MIKES SUBS')) THEN 'JERSEY MIKES SUBS'
    WHEN (contains(BRAND_ENTITY, 'LITTLE CAESARS')) THEN 'LITTLE CAESARS'
    WHEN (contains(BRAND_ENTITY, 'ZAXBYS')) THEN 'ZAXBYS'
    WHEN (contains(BRAND_ENTITY, 'MOES SOUTHWEST GRILL')) THEN 'MOES SOUTHWEST GRILL'
    WHEN (contains(BRAND_ENTITY, 'BEEF O BRADYS')) THEN 'BEEF O''BRADYS'
    WHEN (contains(BRAND_ENTITY, 'HUDDLE HOUSE')) THEN 'HUDDLE HOUSE'
    WHEN (contains(BRAND_ENTITY, 'BLAZE PIZZA')) THEN 'BLAZE PIZZA'
    ELSE BRAND_ENTITY END AS CLEAN_ENTITY
  FROM branded
),
complete AS (
  SELECT FILE_NAME, ROW_NO, CLEAN_ENTITY AS ENTITY, CLEAN_ADDRESS AS ADDRESS, CITY, ZIPCODE FROM cleaned
  WHERE CLEAN_ENTITY IS NOT NULL AND CLEAN_ADDRESS IS NOT NULL AND CITY IS NOT NULL AND ZIPCODE IS NOT NULL
)
