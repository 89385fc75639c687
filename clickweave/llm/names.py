"""Given names by script and gender, and the words that tell names from other capitalised words."""

from __future__ import annotations

#: Names whose bearers usually have two family names.
_TWO_FAMILIES_F = """María Carmen Lucía Ana Isabel Pilar Dolores Teresa Rosa Cristina Marta Paula Raquel Silvia Beatriz Rocío
Inés Alicia Nuria Montserrat Mercedes Ximena Valentina Camila Gabriela Daniela Fernanda Guadalupe Alejandra Verónica Mónica
Adriana Leticia Yolanda Consuelo Esperanza Catalina Concepción Encarnación Josefa Luisa Esther Noelia Lorena Marisol""".split()
_TWO_FAMILIES_M = """Carlos Miguel Javier Antonio José Juan Francisco Jesús Pedro Alejandro Fernando Luis Sergio Pablo Jorge
Alberto Álvaro Diego Adrián Raúl Enrique Ramón Vicente Iván Rubén Óscar Andrés Joaquín Santiago Eduardo Víctor Mario Roberto
Jaime Ignacio Ricardo Salvador Emilio Julián Tomás Agustín Guillermo Gabriel Rafael Gonzalo Felipe Rodrigo Esteban Arturo
Gustavo Hugo Mateo Nicolás Martín Sebastián Alfonso Ernesto Lorenzo Pascual João Paulo Tiago Manuel Joaquim Rui""".split()
TWO_FAMILIES = frozenset(_TWO_FAMILIES_F + _TWO_FAMILIES_M)

_LATIN_F = """Anna Maria Laura Sarah Emma Julia Sofia Marie Elena Claire Lucia Emily Hannah Camille Susan Karen Linda Patricia
Jennifer Mary Elizabeth Barbara Jessica Margaret Lisa Betty Sandra Ashley Donna Carol Michelle Amanda Melissa Deborah Stephanie
Rebecca Sharon Cynthia Kathleen Amy Angela Shirley Brenda Pamela Nicole Samantha Katherine Christine Debra Rachel Carolyn Janet
Catherine Heather Diane Olivia Julie Joyce Victoria Kelly Christina Joan Evelyn Lauren Judith Megan Andrea Cheryl Jacqueline
Martha Gloria Ann Anne Sara Madison Frances Kathryn Janice Alice Abigail Sophia Judy Grace Denise Amber Doris Marilyn Danielle
Beverly Isabella Theresa Diana Natalie Brittany Charlotte Kayla Alexis Lori Jane Helen Ruth Nancy Dorothy Virginia Rose Lucy
Molly Chloe Zoe Ella Mia Ava Amelia Harper Eleanor Nora Hazel Violet Lily Ellen Fiona Bridget Siobhan Tracy Wendy Tina Gail
Peggy Sally Sue Jill Kate Katie Kathy Cathy Vanessa Naomi Audrey Erin Tiffany Crystal Florence Edith Agnes Esme Imogen
Harriet Georgina Gemma Hayley Kirsty Ursula Monika Petra Sabine Renate Helga Karin Brigitte Ingrid Erika Gisela Andrea Claudia
Susanne Gabriele Birgit Heike Martina Angelika Silke Anja Katrin Kathrin Stefanie Nadine Sandra Melanie Tanja Anke Ute Elke Jutta
Christa Hildegard Gertrud Ilse Waltraud Frieda Greta Lena Leonie Lea Johanna Katharina Franziska Antonia Clara Luise Mathilda Ida
Marlene Svenja Annika Annette Bettina Cornelia Doris Eva Heidi Kerstin Simone Sonja Ulrike Jana Nathalie Isabelle Sylvie Françoise
Monique Catherine Martine Jacqueline Chantal Valérie Sandrine Véronique Céline Aurélie Émilie Élodie Hélène Geneviève Madeleine
Jeanne Suzanne Denise Odile Colette Brigitte Dominique Nadine Corinne Delphine Stéphanie Virginie Florence Laurence Karine Agnès
Manon Léa Chloé Inès Jade Louise Juliette Margaux Mathilde Pauline Charlène Élise Zoé Anaïs Amélie Noémie Solène Lucie Giulia Chiara
Francesca Federica Alessandra Paola Giovanna Caterina Agnieszka Katarzyna Małgorzata Joanna Magdalena Zofia Ewa Zuzana Ivana Milena
Ingeborg Astrid Sigrid Freja Saga Elin Linnea Fatima Aisha Layla Zainab Mariam Yasmin Leila Amina Khadija Ayşe Emine Zeynep Elif Priya
Anjali Sunita Pooja Deepika Lakshmi Kavita Neha Mei Ling Xiaoling Yuki Sakura Yoko Keiko Akiko Olga Irina Tatiana Natalia Svetlana
Ekaterina Yulia Ludmila Anastasia Oksana Galina""".split()
_LATIN_M = """John James Robert Michael David Thomas Daniel Paul Peter Pierre Hans Klaus Stefan Jean William Richard Joseph Charles
Christopher Matthew Anthony Mark Donald Steven Andrew Kenneth Joshua Kevin Brian George Timothy Ronald Jason Edward Jeffrey Ryan Jacob
Gary Nicholas Eric Jonathan Stephen Larry Justin Scott Brandon Benjamin Samuel Gregory Alexander Patrick Frank Raymond Jack Dennis
Jerry Tyler Aaron Henry Douglas Nathan Zachary Kyle Noah Ethan Jeremy Walter Christian Keith Roger Terry Austin Sean Gerald Carl Harold
Dylan Arthur Lawrence Jordan Jesse Bryan Bruce Albert Willie Alan Philip Randy Vincent Russell Bobby Johnny Bradley Simon Oliver Harry
Charlie Oscar Leo Theo Archie Freddie Alfie Liam Lucas Mason Logan Elijah Owen Caleb Isaac Luke Adam Ian Neil Graham Nigel Trevor Colin
Stuart Malcolm Derek Geoffrey Barry Clive Hugh Duncan Angus Callum Connor Declan Brendan Seamus Martin Tony Steve Mike Bob Bill Jim Joe
Tom Tim Dan Dave Ben Sam Nick Rob Jeff Greg Matt Chris Alex Andy Pete Ken Ron Don Ray Fred Ted Max Will Grant Craig Todd Chad Derrick
Marcus Curtis Lance Wayne Ralph Roy Eugene Louis Howard Ernest Stanley Leonard Norman Clarence Jürgen Wolfgang Günter Günther Helmut
Manfred Uwe Dieter Horst Bernd Werner Heinz Gerhard Rainer Jörg Karl Heinrich Walter Kurt Otto Friedrich Wilhelm Hermann Ernst Fritz
Georg Josef Franz Johann Johannes Andreas Matthias Markus Christoph Sven Torsten Thorsten Dirk Ralf Frank Holger Volker Olaf Lars Jens
Kai Tobias Sebastian Florian Felix Jonas Lukas Leon Finn Elias Moritz Philipp Fabian Dominik Marcel Tim Jan Niklas Maximilian Konrad
Ludwig Siegfried Gottfried Rudolf Erich Egon Reinhard Norbert Hartmut Detlef Harald Joachim Michel André Philippe Alain Bernard Jacques
Daniel Gérard Claude François Christophe Nicolas Laurent Frédéric Éric Stéphane Olivier Sébastien Thierry Pascal Didier Guillaume Julien
Antoine Mathieu Maxime Romain Clément Alexandre Quentin Valentin Baptiste Étienne Rémi Jérôme Benoît Yves Henri Marcel René Roland Serge
Gilles Hervé Thibault Loïc Damien Arnaud Cédric Fabrice Xavier Emmanuel Lucien Gaston Émile Raphaël Théo Enzo Giovanni Giuseppe Marco
Luca Andrea Matteo Francesco Alessandro Stefano Paolo Roberto Massimo Piotr Krzysztof Andrzej Tomasz Paweł Jakub Marek Lech Jiří Pavel
Petr Milan Zoran Dragan Erik Anders Nils Olof Magnus Gunnar Bjørn Søren Mikkel Mohammed Mohamed Muhammad Ahmed Ali Omar Hassan Hussein
Ibrahim Yusuf Mustafa Mehmet Khalid Tariq Rajesh Amit Sanjay Vijay Anil Sunil Rahul Arjun Ravi Suresh Krishna Wei Jun Hiroshi Takashi
Kenji Satoshi Haruki Akira Ivan Sergei Sergey Alexei Dmitri Dmitry Andrei Mikhail Nikolai Vladimir Boris Igor Oleg Yuri Viktor""".split()


def _kinds(lists: dict[tuple[str, str], list[str]]) -> dict[tuple[str, str], list[str]]:
    """Each name once, in the first list that has it."""
    seen: set[str] = set()
    return {kind: [n for n in dict.fromkeys(names) if not (n in seen or seen.add(n))] for kind, names in lists.items()}


#: Common given names by script and gender; both what is found and what replaces it.
GIVEN_NAMES = _kinds({
    ("latin", "f"): _LATIN_F + _TWO_FAMILIES_F,
    ("latin", "m"): _LATIN_M + _TWO_FAMILIES_M,
    ("cyrillic", "f"): """Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия Анастасия Дарья Ксения Марина Людмила
Галина Валентина Нина Людмила Полина Виктория Алиса Софья Маргарита Лариса Тамара Оксана Евгения Александра Вероника""".split(),
    ("cyrillic", "m"): """Иван Сергей Алексей Дмитрий Андрей Михаил Николай Владимир Павел Виктор Александр Евгений Юрий Олег Игорь
Максим Роман Денис Антон Артём Кирилл Илья Константин Борис Григорий Пётр Василий Фёдор Степан Георгий Никита Егор Вадим""".split(),
    ("greek", "f"): """Μαρία Ελένη Κατερίνα Βασιλική Σοφία Αγγελική Γεωργία Δήμητρα Αικατερίνη Κωνσταντίνα Παρασκευή Άννα Ιωάννα
Ειρήνη Χριστίνα Αναστασία Ευαγγελία""".split(),
    ("greek", "m"): """Γιώργος Δημήτρης Κώστας Γιάννης Νίκος Παναγιώτης Γεώργιος Δημήτριος Κωνσταντίνος Ιωάννης Νικόλαος Χρήστος
Βασίλης Αθανάσιος Μιχάλης Σπύρος Αντώνης Θανάσης Αλέξανδρος""".split(),
})

#: Given names that are also words, places or titles; they count only next to a family name or a title.
WORDS_TOO = frozenset("""Mark Will Grant Frank Bill Jack Don Ray Max Art Rose Grace Hazel Violet Lily Amber Crystal Joy Harper
Mason Christian Austin Jordan Madison Florence Victoria Charlotte Virginia Sofia Sue Gail Ling Mei Saga Jade Ali Jean Lance Chad Wayne
Santiago Salvador Mercedes Dolores Pilar Esperanza Consuelo Rosa Valentin Jesús Ernst Kai Jun Wei Pascal Kelly Tracy Lea Milan Theo Norman
Stanley Lawrence Russell Logan Tyler Louis Guadalupe Concepción Encarnación Ute Ida Ava Elif Rob Nick Tim Claude Roman Роман Пётр""".split())

#: After a name that is also a word or a place, these make it a place.
PLACES = frozenset("""River Square Street Avenue Road Lane Park Garden Gardens Lake Valley County City Town Beach Bay Island Islands Bridge Hall
House University College School Hospital Airport Station Museum Church Hills Mountain Mountains Springs Falls Harbor Harbour""".split())

#: Given names that open questions, too; at the start of a sentence they count only after a title.
OPENERS = frozenset(["Will"])

#: Capitalised words that are no family names, though they may follow a given name.
NOT_FAMILY = frozenset("""I The A An And Or But If In On At By For From To Of With As Is Was He She It We You They His Her My Our This That
These Those There Then When Where Who What Why How Not No Yes Please All Mr Mrs Ms Dr Prof Monday Tuesday Wednesday Thursday Friday Saturday
Sunday January February March April May June July August September October November December Der Die Das Ein Eine Und Oder Aber Wenn Im In
Am An Auf Für Von Zu Mit Ist War Er Sie Es Wir Ihr Ich Nicht Montag Dienstag Mittwoch Donnerstag Freitag Samstag Sonntag Januar Februar März
Mai Juni Juli Oktober Dezember Le La Les Un Une Et Ou Mais Si Dans Sur Pour De Du Des Avec Est Il Elle Nous Vous Ils Elles Je Ce Cette El Los
Las Una Y O Pero En Con Es Era Él Ella Nosotros Yo Esto Esta Este Herr Frau""".split())

#: Forms of address before a name.  After those of the second group other capitalised words are common.
TITLES = """Mr Mrs Ms Miss Mx Sir Madam Dr Prof Professor Doctor Monsieur Madame Mademoiselle Mme Mlle Señor Señora Señorita Sr Sra Srta
Doña Signor Signora Senhor Senhora Rev Capt Sgt Lt Господин Госпожа Κύριος Κυρία""".split()
TITLES_AMONG_NOUNS = "Herr Herrn Frau Fräulein".split()
