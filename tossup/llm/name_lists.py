"""Seed word lists for detecting and replacing person names. Other names come from the corpus."""

# Common given names by script and gender.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Greta
        Isabel Jane Jennifer Jessica Julia Karen Katharina Linda Lucia Margaret Maria Marie Mary
        Monika Nancy Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans Jacques
        James Javier John Joseph José Juan Jürgen Kevin Klaus Luis Matthew Michael Miguel Mohammed
        Oliver Paul Peter Pierre Richard Robert Thomas William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Gender-marking suffixes for synthetic given names.
GENDER_ENDINGS = {
    ("Latin", "female"): "a",
    ("Latin", "male"): "o",
    ("Cyrillic", "female"): "на",
    ("Cyrillic", "male"): "ий",
    ("Greek", "female"): "α",
    ("Greek", "male"): "ος",
}
# Suffixes that indicate gender or descent in other names.
INFLECTION_ENDINGS = "[оеё]ва?|ина?|ский|ская|ος|ου|ης|ski|ska|(?<=...)a"

# The most common Chinese surnames, given-name characters by gender, and honorifics.
HAN_SURNAMES = "王李张張刘劉陈陳杨楊黄黃赵趙吴吳周徐孙孫马馬朱胡郭何林罗羅郑鄭梁谢謝宋唐韩韓冯邓曹彭"
HAN_GIVEN = {
    "female": "芳娜敏静靜丽麗艳娟秀英霞桂兰玲燕婷",
    "male": "伟偉强強磊军軍洋勇杰涛超刚剛鹏辉斌浩峰",
}
HAN_TITLES = "先生 女士 小姐 教授 博士 医生 老师".split()

# Honorifics that mark the following capitalized word as a name.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)
# Particles that can precede a surname.
PARTICLES = [
    "bin",
    "da",
    "de",
    "de la",
    "del",
    "di",
    "van",
    "van de",
    "van den",
    "van der",
    "von",
]

# Words that usually precede a place or thing rather than a person.
NON_PERSON_CUES = (
    "a across an at el en im in inside into la le near the throughout under via".split()
)
# Words that may always be capitalized in a corpus but do not reliably indicate a person:
# sentence openers, day and month names, and parts of location and organization names.
COMMON_WORDS = """
    after also an and ask but call contact dear do hello he hi however if it meanwhile meet no now
    please see she so thanks the then they this today tomorrow we when will yes yesterday you
    monday tuesday wednesday thursday friday saturday sunday
    january february march april may june july august september october november december
    airport association avenue bank bay center church city college committee commons company corp
    council county court creative department east fort foundation general great group hospital hotel
    house inc institute international island kingdom lake las licence license los ltd mount museum
    national new north ocean park party port press public republic river road royal saint san santa
    school sea south square state states station street times union united university valley west
""".split()
